SELECT * FROM normals
