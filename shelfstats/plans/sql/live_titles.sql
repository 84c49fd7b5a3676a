SELECT DISTINCT biblionumber FROM biblioitems WHERE deleted_on IS NULL
