-- Rows whose non-null audience id occurs in at least two stored rows.
SELECT xyz_campaign_id, fb_campaign_id, gender, age, interest, Spent
FROM ad_performance
WHERE fb_campaign_id IN (SELECT fb_campaign_id FROM ad_performance
                         WHERE fb_campaign_id IS NOT NULL
                         GROUP BY fb_campaign_id HAVING count(*) > 1)
