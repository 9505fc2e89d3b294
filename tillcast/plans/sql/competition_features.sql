-- Signed days since the competitor opened and the rounded natural log of its distance.
WITH p AS (SELECT DISTINCT * FROM shop_profiles WHERE store IS NOT NULL)
SELECT r.id, r.store, r.date,
       CAST(CASE WHEN p.competitionopensincemonth BETWEEN 1 AND 12
                 THEN datediff('day', make_date(p.competitionopensinceyear, p.competitionopensincemonth, 1), r.date)
            END AS INTEGER) AS daysincompetition,
       CASE WHEN p.competitiondistance > 0 THEN round(ln(p.competitiondistance)) END AS rnd_competitiondistance
FROM shop_records r LEFT JOIN p ON r.store = p.store
