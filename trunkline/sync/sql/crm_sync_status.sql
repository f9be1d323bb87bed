-- uses: customer_insights
SELECT customer_id, churn_risk_score, total_monthly_revenue,
       CASE WHEN held THEN 'SYNCED' END AS sync_status,
       CASE WHEN held THEN TIMESTAMPTZ '2024-02-15 00:00:00+00' END AS sync_date
FROM (SELECT *, customer_id IN (SELECT oss_customer_id__c FROM crm_accounts) AS held FROM customer_insights)
