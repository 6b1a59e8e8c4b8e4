intercept + list_sum(CASE kind
    WHEN 'linear' THEN list_transform(z, lambda x, i: x * weights[i])
    ELSE list_transform(range(1, layers[2] + 1), lambda j: weights[28 * layers[2] + j] * greatest(
        0, weights[27 * layers[2] + j] + list_dot_product(z, list_slice(weights, j, 27 * layers[2], layers[2]))))
    END)
