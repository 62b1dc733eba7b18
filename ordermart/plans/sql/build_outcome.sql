SELECT model, row_count, control_total, failed_rule_count, sum(failed_rule_count) OVER () = 0 AS published
FROM model_sizes JOIN model_status USING (model)
