SELECT * FROM $approved_by_month
