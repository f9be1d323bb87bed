-- uses: customer_insights
SELECT crm_id, customer_id AS oss_customer_id__c, customer_name AS name, account_type AS account_type__c,
       customer_health AS customer_health__c, churn_risk_score AS churn_risk__c,
       upsell_opportunity AS upsell_opportunity__c, total_monthly_revenue AS monthly_revenue__c,
       total_active_services AS active_services__c, customer_lifetime_value AS customer_lifetime_value__c,
       TIMESTAMPTZ '2024-02-15 00:00:00+00' AS last_sync_date__c, owner_team
FROM customer_insights LEFT JOIN crm_accounts a ON a.oss_customer_id__c = customer_id
UNION ALL
SELECT * FROM crm_accounts ANTI JOIN customers ON oss_customer_id__c = customer_id
