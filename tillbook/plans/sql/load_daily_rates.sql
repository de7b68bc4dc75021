SELECT date, rate FROM usable_rates WHERE NOT corrected
