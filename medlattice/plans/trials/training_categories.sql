-- The categories of sex and race among the training rows, numbered from 0, with the most frequent marked.
-- uses: prepared_participants
SELECT input_name, category,
    row_number() OVER (ORDER BY input_name DESC, category) - 1 AS category_no,
    row_number() OVER (PARTITION BY input_name ORDER BY count(*) DESC, category) = 1 AS is_most_frequent
FROM (SELECT sex, race FROM prepared_participants WHERE is_training) UNPIVOT (category FOR input_name IN (sex, race))
GROUP BY input_name, category
