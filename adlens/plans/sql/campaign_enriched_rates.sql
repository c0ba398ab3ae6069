-- Campaign enquiry and sale rates with advertiser, vertical and currency.
WITH r AS (SELECT xyz_campaign_id, count(*) AS rows,
                  avg(Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0)) AS avg_TCR,
                  avg(Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0)) AS avg_ACR
           FROM ad_performance GROUP BY xyz_campaign_id)
SELECT r.xyz_campaign_id, regexp_replace(c.advertiser, '^\s+|\s+$', '', 'g') AS advertiser, c.vertical, c.currency,
       r.rows, r.avg_TCR, r.avg_ACR
FROM r LEFT JOIN campaigns AS c ON c.xyz_campaign_id = r.xyz_campaign_id
