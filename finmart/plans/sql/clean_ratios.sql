SELECT * FROM clean_ratios
