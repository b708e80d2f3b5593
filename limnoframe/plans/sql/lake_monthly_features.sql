SELECT * FROM lake_monthly
