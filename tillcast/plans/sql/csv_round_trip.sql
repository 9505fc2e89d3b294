-- Store profiles as text: NULL as '', booleans as 'true'/'false'.
SELECT coalesce(CAST(store AS VARCHAR), '') AS store, coalesce(CAST(storetype AS VARCHAR), '') AS storetype, coalesce(CAST(assortment AS VARCHAR), '') AS assortment, coalesce(CAST(competitiondistance AS VARCHAR), '') AS competitiondistance, coalesce(CAST(competitionopensincemonth AS VARCHAR), '') AS competitionopensincemonth,
       coalesce(CAST(competitionopensinceyear AS VARCHAR), '') AS competitionopensinceyear, CASE WHEN promo2 THEN 'true' WHEN NOT promo2 THEN 'false' ELSE '' END AS promo2, coalesce(CAST(promo2sinceweek AS VARCHAR), '') AS promo2sinceweek, coalesce(CAST(promo2sinceyear AS VARCHAR), '') AS promo2sinceyear,
       coalesce(CAST(promointerval AS VARCHAR), '') AS promointerval, coalesce(CAST(storestate AS VARCHAR), '') AS storestate
FROM shop_profiles
