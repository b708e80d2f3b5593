SELECT lake_id, season_end,
       lag(tp) OVER w AS tp_lag1, lead(tp) OVER w AS tp_lead1,
       lag(chla) OVER w AS chla_lag1, lead(chla) OVER w AS chla_lead1,
       lag(temp) OVER w AS temp_lag1, lead(temp) OVER w AS temp_lead1,
       lag(pptn) OVER w AS pptn_lag1, lead(pptn) OVER w AS pptn_lead1
FROM lake_seasons WINDOW w AS (PARTITION BY lake_id ORDER BY season_end)
