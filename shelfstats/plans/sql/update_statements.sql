-- Completes the rows of a table updates(biblionumber, insert_clause) into SPARQL.
SELECT biblionumber,
       'PREFIX : <http://catalog.example/ontology#> '
       || 'DELETE { ?pub :hasHomeBranch ?homeBranch ; :hasAvailableBranch ?availBranch ; :hasNumItems ?numItems } '
       || insert_clause
       || 'WHERE { ?pub :recordId "' || biblionumber || '" . OPTIONAL { ?pub :hasNumItems ?numItems } '
       || 'OPTIONAL { ?pub :hasHomeBranch ?homeBranch } OPTIONAL { ?pub :hasAvailableBranch ?availBranch } };'
       AS statement
FROM updates
