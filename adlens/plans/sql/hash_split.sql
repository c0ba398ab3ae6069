-- 80/20 split by the first 8 hex digits of md5('<ad_id>:0').
SELECT ad_id,
       CASE WHEN ('0x' || substr(md5(ad_id::VARCHAR || ':0'), 1, 8))::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM ad_performance
