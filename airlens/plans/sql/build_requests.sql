-- One latest-endpoint request per distinct watched location.
SELECT DISTINCT location_id,
       'https://api.airdata.example/v3/locations/' || CAST(location_id AS VARCHAR) || '/latest' AS url
FROM watchlist WHERE location_id IS NOT NULL
