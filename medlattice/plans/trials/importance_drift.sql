-- uses: shap_values
WITH quarters AS (
    SELECT date_trunc('quarter', enrolled_on)::DATE AS quarter_start, feature,
        count(*) AS participants,
        avg(abs(shap_value)) AS importance,
        row_number() OVER (PARTITION BY quarter_start ORDER BY round(importance, 9) DESC, feature) AS rank_no
    FROM participants JOIN shap_values USING (participant_id)
    WHERE enrolled_on IS NOT NULL
    GROUP BY quarter_start, feature
)
SELECT this.*, this.importance - last.importance AS importance_change, this.rank_no - last.rank_no AS rank_change
FROM quarters this
LEFT JOIN quarters last ON last.feature = this.feature AND last.quarter_start + INTERVAL 3 MONTH = this.quarter_start
