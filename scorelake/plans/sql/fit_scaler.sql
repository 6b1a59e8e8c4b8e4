WITH cells AS (
    SELECT unnest([{{feature_names}}]) AS feature, unnest(range(1, 28)) AS place, unnest([{{features}}]) AS value
    FROM {{training_matrix}} WHERE NOT is_test
)
SELECT feature, CAST(place AS INTEGER) AS position, count(*) AS n_rows, avg(value) AS mean,
       if(min(value) < max(value), stddev_pop(value), 1) AS scale
FROM cells
GROUP BY feature, place
