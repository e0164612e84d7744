-- Directory id per distinct trimmed partner code: the first rule with a match, smallest id within it.
WITH codes AS (SELECT DISTINCT trim(partner_code) AS partner_code FROM engagement_roles WHERE partner_code IS NOT NULL),
m AS (
  SELECT c.partner_code, d.staff_id,
         CASE WHEN d.staff_id = c.partner_code THEN 1
              WHEN right(d.staff_id, 6) = right(c.partner_code, 6) THEN 2
              WHEN d.staff_id IN ('CN' || c.partner_code, 'HK' || c.partner_code, 'MO' || c.partner_code) THEN 3
              WHEN regexp_full_match(d.staff_id, '[0-9]+') AND regexp_full_match(c.partner_code, '[0-9]+')
                   AND CAST(d.staff_id AS HUGEINT) = CAST(c.partner_code AS HUGEINT) THEN 4 END AS rule
  FROM codes c, staff_directory d
),
best AS (SELECT partner_code, arg_min(staff_id, (rule, staff_id)) AS staff_id, min(rule) AS rule
         FROM m WHERE rule IS NOT NULL GROUP BY partner_code)
SELECT c.partner_code, b.staff_id, CAST(b.rule AS INTEGER) AS rule FROM codes c LEFT JOIN best b USING (partner_code)
