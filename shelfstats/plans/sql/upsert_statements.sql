-- One SPARQL update for each row of a table named records.
WITH listed AS (
    SELECT biblionumber, items_total, [
        nullif(array_to_string([
            '"' || code.replace('\', '\\').replace('"', '\"')
                       .replace(chr(10), '\n').replace(chr(13), '\r').replace(chr(9), '\t') || '"'
            FOR code IN codes
        ], ','), '')
        FOR codes IN [branches, availability]
    ] AS lists
    FROM records
),
updates AS (
    SELECT biblionumber,
           'INSERT { ' || concat_ws(
               '. ',
               '?pub :hasNumItems ' || items_total,
               '?pub :hasHomeBranch ' || lists[1],
               '?pub :hasAvailableBranch ' || lists[2]
           ) || ' } ' AS insert_clause
    FROM listed
)
SELECT * FROM {{update_statements}}
