-- Open tickets of the default project.
SELECT key, summary, status, created FROM tickets WHERE project = 'SEC' AND status NOT IN ('Done', 'Invoice', 'Review')
