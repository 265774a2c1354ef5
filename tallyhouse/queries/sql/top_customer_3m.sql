SELECT * EXCLUDE (rank) FROM $customer_ranking WHERE rank = 1
