SELECT lake_id, month_end,
       CASE WHEN count(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) = 2
            THEN sum(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) END AS pptn_prev_2,
       CASE WHEN count(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
            THEN sum(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS pptn_prev_3,
       CASE WHEN count(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4
            THEN sum(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END AS pptn_prev_4,
       CASE WHEN count(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5
            THEN sum(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS pptn_prev_5,
       CASE WHEN count(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
            THEN sum(pptn) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS pptn_prev_6,
       CASE WHEN count(temp) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) = 2
            THEN avg(temp) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) END AS temp_prev_2,
       CASE WHEN count(temp) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
            THEN avg(temp) OVER (PARTITION BY lake_id ORDER BY month_end ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS temp_prev_3
FROM lake_monthly
