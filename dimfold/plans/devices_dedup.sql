SELECT DISTINCT * FROM devices
