SELECT * FROM $customer_volume_3m
