list_transform([{{features}}], lambda x, i: (x - mean[i]) / scale[i])
