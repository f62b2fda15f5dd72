SELECT exposed.*, geom FROM interface AS exposed JOIN land_polygons USING (id_polygon)
