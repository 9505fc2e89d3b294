-- The offline feature view: entity id, event time and the declared fields cast to their types.
WITH ff AS (
WITH p AS (SELECT DISTINCT * FROM shop_profiles WHERE store IS NOT NULL),
hm AS (
SELECT store,
       avg(CASE WHEN open THEN 1 ELSE 0 END) AS shopavg_open,
       avg(CAST(sales AS DOUBLE) / nullif(customers, 0)) AS shopavg_salespercustomer,
       avg(CASE WHEN schoolholiday THEN 1 ELSE 0 END) AS shopavg_schoolholiday,
       avg(CASE WHEN schoolholiday OR stateholiday = 't' THEN sales END) AS shopsales_holiday,
       avg(CASE WHEN promo THEN sales END) AS shopsales_promo,
       avg(CASE WHEN dayofweek(date) = 6 THEN sales END) AS shopsales_saturday
FROM shop_records GROUP BY store
),
cal AS (
WITH r AS (SELECT id, date, CAST(datediff('day', DATE '1970-01-01', date) AS INTEGER) AS dn FROM shop_records)
SELECT id,
       CAST(day(date) AS INTEGER) AS day,
       CAST(dayofweek(date) + 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear(date) AS INTEGER) AS dayofyear,
       CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(year(date) AS INTEGER) AS year,
       dn AS date_num,
       CAST(((dn % 14) + 14) % 14 AS INTEGER) AS daysinpromocycle,
       CAST(((dn % 90) + 90) % 90 AS INTEGER) AS secondary_promo_cycle_day
FROM r
),
oy AS (
SELECT id, CAST(lag(CASE WHEN open THEN 1 ELSE 0 END) OVER (PARTITION BY store ORDER BY date, id) AS INTEGER) AS dayavg_openyesterday
FROM shop_records WHERE date IS NOT NULL
UNION ALL
SELECT id, NULL FROM shop_records WHERE date IS NULL
),
fl AS (
SELECT id,
       CASE WHEN open THEN 1 ELSE 0 END AS open_flag,
       CASE WHEN promo THEN 1 ELSE 0 END AS promo_flag,
       CASE WHEN schoolholiday THEN 1 ELSE 0 END AS schoolholiday_flag,
       CASE WHEN stateholiday = 't' THEN 1 ELSE 0 END AS stateholiday_flag,
       CASE WHEN schoolholiday OR stateholiday = 't' THEN 1 ELSE 0 END AS holiday_flag,
       1 - CASE WHEN open THEN 1 ELSE 0 END AS closurefeat
FROM shop_records
),
hw AS (
WITH r AS (SELECT id, store, CASE WHEN schoolholiday OR stateholiday = 't' THEN 1 ELSE 0 END AS h,
                  datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL)
SELECT id,
  CAST(sum(h) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS BIGINT) AS holidays_lastweek,
  CAST(sum(h) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN CURRENT ROW AND 6 FOLLOWING) AS BIGINT) AS holidays_thisweek,
  CAST(sum(h) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS BIGINT) AS holidays_nextweek
FROM r
UNION ALL
SELECT id, NULL, NULL, NULL FROM shop_records WHERE date IS NULL
),
tp AS (
WITH r AS (SELECT id, store, CASE WHEN promo THEN sales END AS ps, CASE WHEN promo THEN customers END AS pc,
                  datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL)
SELECT id,
  avg(ps) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS prevquarter_dps_med,
  avg(pc) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS prevquarter_cust_dps_med,
  avg(pc) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS prevyear_cust_dps_med
FROM r
UNION ALL
SELECT id, NULL, NULL, NULL FROM shop_records WHERE date IS NULL
),
tm AS (
WITH r AS (SELECT id, store, sales, customers, datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL)
SELECT id,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_30,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_90,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 180 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_180,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_365,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 730 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_730,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_30,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_90,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 180 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_180,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_365,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 730 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_730
FROM r
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM shop_records WHERE date IS NULL
),
ly AS (
WITH l AS (SELECT id, lag(sales, 30) OVER w AS l30, lag(sales, 365) OVER w AS l365
           FROM shop_records WHERE date IS NOT NULL WINDOW w AS (PARTITION BY store ORDER BY date, id))
SELECT id, (CAST(l30 AS DOUBLE) - l365) / nullif(l365, 0) AS lastmonth_yoy FROM l
UNION ALL
SELECT id, NULL FROM shop_records WHERE date IS NULL
),
ts AS (
WITH r AS (SELECT id, store, sales, datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL),
q AS (SELECT *,
        avg(dn) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS md90,
        avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS my90,
        avg(dn) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS md365,
        avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS my365
      FROM r),
t AS (SELECT id,
        avg((dn - md90) * (sales - my90)) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS a90,
        avg((dn - md90) * (dn - md90)) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS b90,
        avg((dn - md365) * (sales - my365)) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS a365,
        avg((dn - md365) * (dn - md365)) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS b365
      FROM q)
SELECT id, a90 / nullif(b90, 0) AS linmod_quarterly, a365 / nullif(b365, 0) AS linmod_yearly FROM t
UNION ALL
SELECT id, NULL, NULL FROM shop_records WHERE date IS NULL
),
we AS (
WITH s AS (SELECT DISTINCT store, storestate FROM shop_profiles WHERE store IS NOT NULL),
     w AS (SELECT state, date, avg(maxtemperaturec) AS mt, avg(CAST(precipitationmm AS DOUBLE)) AS pr
           FROM state_weather GROUP BY state, date)
SELECT r.id, r.store, r.date, s.storestate, w.mt AS weather_maxtemp, w.pr AS weather_precip
FROM shop_records r LEFT JOIN s ON r.store = s.store
LEFT JOIN w ON w.state = s.storestate AND w.date = r.date
),
rw AS (
WITH s AS (SELECT DISTINCT store, storestate FROM shop_profiles WHERE store IS NOT NULL),
     w AS (SELECT state, date, avg(maxtemperaturec) AS mt, avg(CAST(precipitationmm AS DOUBLE)) AS pr
           FROM state_weather GROUP BY state, date),
     we AS (SELECT r.id, r.date, s.storestate, w.mt, w.pr
            FROM shop_records r LEFT JOIN s ON r.store = s.store
            LEFT JOIN w ON w.state = s.storestate AND w.date = r.date),
     d AS (SELECT storestate, date, datediff('day', DATE '1970-01-01', date) AS dn,
                  sum(mt) AS sm, count(mt) AS cm, sum(pr) AS sp, count(pr) AS cp
           FROM we WHERE storestate IS NOT NULL AND date IS NOT NULL GROUP BY storestate, date),
     t AS (SELECT storestate, date,
                  sum(sm) OVER w7 / nullif(sum(cm) OVER w7, 0) AS mean_mt,
                  sum(sp) OVER w7 / nullif(sum(cp) OVER w7, 0) AS mean_pr
           FROM d WINDOW w7 AS (PARTITION BY storestate ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT we.id, we.storestate,
       we.mt / nullif(t.mean_mt, 0) AS relativeweather_maxtemp,
       we.pr / nullif(t.mean_pr, 0) AS relativeweather_precip
FROM we LEFT JOIN t ON t.storestate = we.storestate AND t.date = we.date
)
SELECT r.id, r.store, r.customers, p.storetype, p.assortment, hm.shopavg_open, hm.shopavg_salespercustomer,
       hm.shopavg_schoolholiday, hm.shopsales_holiday, hm.shopsales_promo, hm.shopsales_saturday, r.date,
       cal.day, cal.dayofweek, cal.dayofyear, cal.month, cal.week, cal.year, oy.dayavg_openyesterday,
       p.promo2, p.promo2sinceweek, p.promo2sinceyear, cal.daysinpromocycle, fl.promo_flag AS primpromocycle,
       r.promo, p.promointerval, p.competitiondistance, p.competitionopensincemonth, p.competitionopensinceyear,
       CAST(CASE WHEN p.competitionopensincemonth BETWEEN 1 AND 12 THEN datediff('day', make_date(p.competitionopensinceyear, p.competitionopensincemonth, 1), r.date) END AS INTEGER) AS daysincompetition,
       CAST(CASE WHEN p.competitionopensincemonth BETWEEN 1 AND 12 THEN datediff('day', make_date(p.competitionopensinceyear, p.competitionopensincemonth, 1), r.date) END AS INTEGER) AS daysincompetition_unrounded,
       CASE WHEN p.competitiondistance > 0 THEN round(ln(p.competitiondistance)) END AS rnd_competitiondistance,
       r.schoolholiday, r.stateholiday, hw.holidays_lastweek, hw.holidays_nextweek, hw.holidays_thisweek,
       tp.prevquarter_dps_med, tm.rolling_avg_sales_180 AS prevhalfyear, tm.rolling_avg_sales_365 AS prevyear_med,
       tp.prevquarter_cust_dps_med, tp.prevyear_cust_dps_med, ly.lastmonth_yoy, ts.linmod_quarterly, ts.linmod_yearly,
       we.weather_maxtemp, we.weather_precip, rw.relativeweather_maxtemp, rw.relativeweather_precip,
       fl.closurefeat, r.event_timestamp, r.sales
FROM shop_records r
LEFT JOIN p ON r.store = p.store
LEFT JOIN hm ON hm.store = r.store
LEFT JOIN cal ON cal.id = r.id
LEFT JOIN oy ON oy.id = r.id
LEFT JOIN fl ON fl.id = r.id
LEFT JOIN hw ON hw.id = r.id
LEFT JOIN tp ON tp.id = r.id
LEFT JOIN tm ON tm.id = r.id
LEFT JOIN ly ON ly.id = r.id
LEFT JOIN ts ON ts.id = r.id
LEFT JOIN we ON we.id = r.id AND we.storestate IS NOT DISTINCT FROM p.storestate
LEFT JOIN rw ON rw.id = r.id AND rw.storestate IS NOT DISTINCT FROM p.storestate
)
SELECT id, event_timestamp,
       CAST(storetype AS VARCHAR) AS storetype,
       CAST(assortment AS VARCHAR) AS assortment,
       CAST(shopavg_open AS DOUBLE) AS shopavg_open,
       CAST(shopavg_salespercustomer AS DOUBLE) AS shopavg_salespercustomer,
       CAST(shopavg_schoolholiday AS DOUBLE) AS shopavg_schoolholiday,
       CAST(shopsales_holiday AS DOUBLE) AS shopsales_holiday,
       CAST(shopsales_promo AS DOUBLE) AS shopsales_promo,
       CAST(shopsales_saturday AS DOUBLE) AS shopsales_saturday,
       CAST(day AS BIGINT) AS day,
       CAST(dayofweek AS BIGINT) AS dayofweek,
       CAST(dayofyear AS BIGINT) AS dayofyear,
       CAST(month AS BIGINT) AS month,
       CAST(week AS BIGINT) AS week,
       CAST(year AS BIGINT) AS year,
       CAST(dayavg_openyesterday AS DOUBLE) AS dayavg_openyesterday,
       CASE WHEN promo2 THEN 'true' WHEN NOT promo2 THEN 'false' END AS promo2,
       CAST(promo2sinceweek AS BIGINT) AS promo2sinceweek,
       CAST(promo2sinceyear AS BIGINT) AS promo2sinceyear,
       CAST(daysinpromocycle AS BIGINT) AS daysinpromocycle,
       CAST(primpromocycle AS BIGINT) AS primpromocycle,
       CASE WHEN promo THEN 'true' WHEN NOT promo THEN 'false' END AS promo,
       CAST(promointerval AS VARCHAR) AS promointerval,
       CAST(competitiondistance AS DOUBLE) AS competitiondistance,
       CAST(competitionopensincemonth AS BIGINT) AS competitionopensincemonth,
       CAST(competitionopensinceyear AS BIGINT) AS competitionopensinceyear,
       CAST(daysincompetition AS BIGINT) AS daysincompetition,
       CAST(daysincompetition_unrounded AS BIGINT) AS daysincompetition_unrounded,
       CAST(rnd_competitiondistance AS DOUBLE) AS rnd_competitiondistance,
       CASE WHEN schoolholiday THEN 'true' WHEN NOT schoolholiday THEN 'false' END AS schoolholiday,
       CAST(stateholiday AS VARCHAR) AS stateholiday,
       CAST(holidays_lastweek AS DOUBLE) AS holidays_lastweek,
       CAST(holidays_nextweek AS DOUBLE) AS holidays_nextweek,
       CAST(holidays_thisweek AS DOUBLE) AS holidays_thisweek,
       CAST(prevquarter_dps_med AS DOUBLE) AS prevquarter_dps_med,
       CAST(prevhalfyear AS DOUBLE) AS prevhalfyear,
       CAST(prevyear_med AS DOUBLE) AS prevyear_med,
       CAST(prevquarter_cust_dps_med AS DOUBLE) AS prevquarter_cust_dps_med,
       CAST(prevyear_cust_dps_med AS DOUBLE) AS prevyear_cust_dps_med,
       CAST(lastmonth_yoy AS DOUBLE) AS lastmonth_yoy,
       CAST(linmod_quarterly AS DOUBLE) AS linmod_quarterly,
       CAST(linmod_yearly AS DOUBLE) AS linmod_yearly,
       CAST(weather_maxtemp AS DOUBLE) AS weather_maxtemp,
       CAST(weather_precip AS DOUBLE) AS weather_precip,
       CAST(relativeweather_maxtemp AS DOUBLE) AS relativeweather_maxtemp,
       CAST(relativeweather_precip AS DOUBLE) AS relativeweather_precip,
       CAST(closurefeat AS BIGINT) AS closurefeat,
       CAST(sales AS DOUBLE) AS sales
FROM ff
