SELECT model AS mart, IF(model[:4] = 'mart', 2, 1) AS built_in_attempt, row_count, control_total
FROM model_sizes
WHERE layer = 'marts'
