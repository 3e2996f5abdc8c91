SELECT * FROM commanded
