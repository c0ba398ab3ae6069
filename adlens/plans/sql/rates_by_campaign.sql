-- Mean enquiry and sale rate per campaign over the stored lifetime rows.
SELECT xyz_campaign_id,
       count(*) AS rows,
       avg(Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0)) AS avg_TCR,
       avg(Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0)) AS avg_ACR
FROM ad_performance
GROUP BY xyz_campaign_id
