SELECT * EXCLUDE (age) FROM {{aged_rows}} WHERE age < 12
