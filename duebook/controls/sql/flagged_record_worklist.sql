-- Every clean row that carries a flag.
SELECT * EXCLUDE (imputed) FROM flag_carriers WHERE data_quality_flags IS NOT NULL
