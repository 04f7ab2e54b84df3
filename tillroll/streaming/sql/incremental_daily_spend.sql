WITH {{arrivals}},
payments AS (FROM merged),
{{daily}}
FROM daily
