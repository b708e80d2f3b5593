SELECT * FROM clean_samples
