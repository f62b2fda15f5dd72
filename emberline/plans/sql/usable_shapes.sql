SELECT *,
       list_min([p.x FOR p IN points]) AS xmin, list_min([p.y FOR p IN points]) AS ymin,
       list_max([p.x FOR p IN points]) AS xmax, list_max([p.y FOR p IN points]) AS ymax
FROM checked_shapes
WHERE status = 'ok'
