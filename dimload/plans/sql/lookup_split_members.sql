WITH latest AS (SELECT max(batch_date) AS d FROM customer_batches)
SELECT c.*, EXISTS (SELECT 1 FROM customer_batches p
                    WHERE p.batch_date < (SELECT d FROM latest) AND p.CustomerAccountNumber = c.CustomerAccountNumber) AS is_known
FROM customer_batches c WHERE c.batch_date = (SELECT d FROM latest)
