SELECT station_id, station_code, station_name_th, basin_code, basin_name_th, province_code,
       province_name_th, agency_code, agency_name_th, latitude, longitude, vertical_datum
FROM station NATURAL JOIN basin NATURAL JOIN province NATURAL JOIN agency
