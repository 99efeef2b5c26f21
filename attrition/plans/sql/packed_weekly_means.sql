SELECT user_id,
    list(value ORDER BY measure) FILTER (span = 'less') AS means_less,
    list(value ORDER BY measure) FILTER (span = '1') AS means_1,
    list(value ORDER BY measure) FILTER (span = '2') AS means_2,
    list(value ORDER BY measure) FILTER (span = '3') AS means_3,
    list(value ORDER BY measure) FILTER (span = '4') AS means_4,
    list(value ORDER BY measure) FILTER (span = 'more') AS means_more
FROM {{weekly_means}}
GROUP BY user_id
