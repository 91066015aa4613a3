WITH months AS (
    SELECT release_id, langage, x,
           (date_trunc('month', release_date) + to_months(x::INT))::DATE AS mois
    FROM ai_releases, tracked_languages, generate_series(-24, 12) AS offsets (x)
    WHERE release_date IS NOT NULL
),
fits AS (
    SELECT release_id, langage,
           regr_slope(coalesce(nombre_questions, 0), x) FILTER (x < 0) AS slope,
           12 * regr_intercept(coalesce(nombre_questions, 0), x) FILTER (x < 0)
               + slope * sum(x) FILTER (x > 0) AS on_trend,
           (sum(coalesce(nombre_questions, 0)) FILTER (x > 0))::BIGINT AS actual
    FROM months LEFT JOIN monthly_mentions USING (mois, langage)
    GROUP BY release_id, langage
)
SELECT release_id, langage,
       slope::DECIMAL(18, 6)::DOUBLE AS trend_slope,
       on_trend::DECIMAL(18, 6)::DOUBLE AS expected,
       actual,
       (actual - on_trend)::DECIMAL(18, 6)::DOUBLE AS effect
FROM fits
