-- uses: crm_account_sync
WITH pairs AS (
    SELECT to_json(a) AS stored, to_json(s) AS synced FROM crm_accounts a JOIN crm_account_sync s USING (crm_id)
    WHERE a.oss_customer_id__c IN (SELECT customer_id FROM customers)
),
cells AS (
    SELECT field_name, stored, stored ->> field_name AS old, synced ->> field_name AS new
    FROM unnest([
        'name', 'account_type__c', 'customer_health__c', 'churn_risk__c', 'upsell_opportunity__c',
        'monthly_revenue__c', 'active_services__c', 'customer_lifetime_value__c'
    ]) AS fields (field_name)
    LEFT JOIN pairs ON true
)
SELECT field_name,
       count(stored) FILTER (old IS NOT DISTINCT FROM new) AS unchanged,
       count(*) FILTER (old <> new) AS changed,
       count(new) FILTER (old IS NULL) AS filled,
       count(old) FILTER (new IS NULL) AS erased,
       (SELECT count(*) FROM crm_account_sync WHERE crm_id IS NULL) AS new_accounts
FROM cells
GROUP BY field_name
