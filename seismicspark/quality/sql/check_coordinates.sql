SELECT * FROM locations WHERE abs(latitude) > 90 OR abs(longitude) > 180 OR depth < 0
