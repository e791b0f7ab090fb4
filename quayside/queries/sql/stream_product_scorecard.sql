SELECT * FROM {{product_scorecard}}
