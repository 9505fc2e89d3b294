-- Facts with their store's distinct profile rows (left join, exact key).
WITH p AS (SELECT DISTINCT * FROM shop_profiles WHERE store IS NOT NULL)
SELECT r.id, r.store, r.dayofweek, r.date, r.sales, r.customers, r.open, r.promo, r.schoolholiday,
       r.stateholiday, r.event_timestamp, p.storetype, p.assortment, p.competitiondistance,
       p.competitionopensincemonth, p.competitionopensinceyear, p.promo2, p.promo2sinceweek,
       p.promo2sinceyear, p.promointerval, p.storestate
FROM shop_records r LEFT JOIN p ON r.store = p.store
