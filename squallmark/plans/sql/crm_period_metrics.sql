-- uses: sliding_metrics
SELECT *
FROM sliding_metrics SEMI JOIN digest_runs USING (period_end)
WHERE channel = 'crm'
