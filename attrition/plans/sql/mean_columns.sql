SELECT measure, unnest((SELECT list(span) FROM {{weekly_ranges}})) AS span FROM {{measure_names}}
