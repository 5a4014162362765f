SELECT * REPLACE (fare::FLOAT[] AS fare, tolls::FLOAT[] AS tolls,
                  pickup_point::FLOAT[] AS pickup_point, leg_miles::FLOAT[] AS leg_miles)
FROM $list_examples
