-- Budgets min, min+step, ... <= max of every valid request.
WITH v AS (SELECT r.*, CASE WHEN budget_min > budget_max THEN 'min_above_max'
                       WHEN budget_step <= 0 THEN 'step_not_positive'
                       WHEN r.xyz_campaign_id NOT IN (SELECT xyz_campaign_id FROM campaigns WHERE xyz_campaign_id IS NOT NULL)
                         THEN 'unknown_campaign'
                       WHEN age NOT IN ('30-34', '35-39', '40-44', '45-49') THEN 'bad_age'
                       WHEN gender NOT IN ('M', 'F') THEN 'bad_gender'
                       WHEN interest IS NULL THEN 'null_interest' END AS reason
      FROM budget_requests AS r)
SELECT request_id, xyz_campaign_id, age, gender, interest, unnest(range(budget_min, budget_max + 1, budget_step))::INTEGER AS spent
FROM v WHERE reason IS NULL
