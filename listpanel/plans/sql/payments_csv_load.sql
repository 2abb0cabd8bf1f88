-- Files printed from the payment table hold its rows.
SELECT * FROM practice_payments
