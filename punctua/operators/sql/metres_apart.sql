-- An expression: the great-circle distance between the rows a and b.
2 * 6371000 * asin(sqrt(least(1,
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2)))
