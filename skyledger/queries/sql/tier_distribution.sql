SELECT loyalty_tier, known.loyalty_tier IS NOT NULL AS is_known,
       count(customer_id) AS total_customers
FROM customers
FULL JOIN (VALUES ('Basic'), ('Silver'), ('Gold'), ('Platinum')) AS known(loyalty_tier)
    USING (loyalty_tier)
GROUP BY ALL
