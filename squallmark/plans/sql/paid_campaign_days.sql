-- uses: paid_exports
SELECT * EXCLUDE (exported_at)
FROM paid_exports
QUALIFY row_number() OVER (
    PARTITION BY channel, campaign_id, report_date
    ORDER BY exported_at DESC) = 1
