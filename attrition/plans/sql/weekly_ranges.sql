SELECT * FROM (
    VALUES ('less', -9999999, 0), ('1', 1, 7), ('2', 8, 14), ('3', 15, 21), ('4', 22, 28), ('more', 29, 9999999)
) ranges(span, first_day, last_day)
