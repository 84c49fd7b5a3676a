SELECT *
FROM copies
WHERE onloan IS NULL AND homebranch = holdingbranch AND notforloan = 0 AND itemlost = 0 AND deleted_on IS NULL
