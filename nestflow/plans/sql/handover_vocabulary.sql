-- Labels of the flattened handover services (opening hours dropped), ranked by frequency then label.
WITH rows AS (
  SELECT hs.u AS label
  FROM place_feed
  LEFT JOIN LATERAL (SELECT unnest(handoverServices) AS u) hs ON true
  LEFT JOIN LATERAL (SELECT unnest(temporaryClosures) AS u) tc ON true),
c AS (SELECT label, count(*) AS frequency FROM rows WHERE label IS NOT NULL GROUP BY label)
SELECT label, frequency,
       CAST(row_number() OVER (ORDER BY frequency DESC, label COLLATE "binary" ASC) - 1 AS INTEGER) AS label_index
FROM c
