-- Name and score events with equal ids, the name's second within 4 before to 2 after the score's.
SELECT l.name, r.score, l.id1, l.id2
FROM name_events l JOIN score_events r
  ON l.id1 = r.id1 AND l.id2 = r.id2
 AND floor(l.ts / 1000) BETWEEN floor(r.ts / 1000) - 4 AND floor(r.ts / 1000) + 2
