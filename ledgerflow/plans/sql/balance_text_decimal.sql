-- Distinct balance texts with the decimal they read as.
SELECT VL_SALDO_FINAL AS text,
       TRY_CAST(replace(VL_SALDO_FINAL, ',', '.') AS DECIMAL(18,2)) AS amount,
       count(*) AS rows
FROM ledger_rows
WHERE VL_SALDO_FINAL IS NOT NULL
GROUP BY VL_SALDO_FINAL
