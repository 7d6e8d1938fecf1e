-- Every distinct postal code text, NULL included.
SELECT DISTINCT address.postalcode AS postalcode FROM place_feed
