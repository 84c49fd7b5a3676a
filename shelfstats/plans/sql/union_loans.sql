SELECT DISTINCT issue_id, biblionumber FROM {{loans_with_title}}
