-- Rows of the reference segment: campaign 916, age 30-34, gender M, interest 15.
SELECT * FROM ad_performance
WHERE xyz_campaign_id = 916 AND age = '30-34' AND gender = 'M' AND interest = 15
