-- uses: dated_usage, monthly_bills
WITH due AS (
    SELECT customer_id, usage_month, count(*) AS billed, round(coalesce(sum(cost), 0), 2) AS owed
    FROM dated_usage
    WHERE scope = 'closed books'
    GROUP BY ALL
), issued AS (
    SELECT customer_id, usage_month, amount_due AS asked FROM monthly_bills
)
SELECT customer_id, usage_month, coalesce(billed, 0) AS records,
       coalesce(owed, 0)::DECIMAL(24, 2) AS amount_due,
       coalesce(asked, 0)::DECIMAL(24, 2) AS issued_amount,
       (amount_due - issued_amount)::DECIMAL(24, 2) AS balance,
       CASE WHEN asked IS NULL THEN 'invoice' WHEN balance > 0 THEN 'debit_note'
            WHEN balance < 0 THEN 'credit_note' ELSE 'unchanged' END AS document
FROM due FULL JOIN issued USING (customer_id, usage_month)
