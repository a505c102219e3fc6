SELECT lead_id, client_id, created_at, updated_at, stage, deal_value
FROM crm_lead_changes
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY updated_at DESC) = 1
    AND is_deleted IS NOT TRUE
