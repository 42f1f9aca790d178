SELECT * EXCLUDE (raw) FROM typed_geolocation
