SELECT '<http://catalog.example/' || url_encode(subject).replace('%2F', '/') || '> '
       || '<http://catalog.example/ontology#' || url_encode(predicate).replace('%2F', '/') || '> '
       || CASE WHEN object_type = 'iri'
                   THEN '<http://catalog.example/' || url_encode(object).replace('%2F', '/') || '>'
               WHEN object_type = 'integer' AND regexp_full_match(object, '[+-]?[0-9]+') THEN object
               ELSE '"' || replace(object, '\', '\\').replace('"', '\"')
                           .replace(chr(10), '\n').replace(chr(13), '\r').replace(chr(9), '\t') || '"' END
       || ' .' AS turtle_line
FROM {{graph_rebuild}}
