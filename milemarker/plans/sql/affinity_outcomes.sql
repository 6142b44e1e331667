-- The affinity score and the label of every assigned user who has a score.
-- uses: conversion_label
SELECT user_id, product_affinity_score AS score, converted_next_30d AS label
FROM user_features JOIN conversion_label USING (user_id)
WHERE score IS NOT NULL
