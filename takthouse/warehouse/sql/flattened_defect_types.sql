-- Each defect type with its root and level, without the surrogate keys, whose values are free.
WITH RECURSIVE rooted AS (
    SELECT defect_code, defect_code AS root_code, 1 AS hierarchy_level FROM defect_type WHERE parent_code IS NULL
    UNION ALL
    SELECT child.defect_code, root_code, hierarchy_level + 1
    FROM rooted
    JOIN defect_type child ON child.parent_code = rooted.defect_code
)
SELECT defect_code, parent_code, root_code, hierarchy_level,
       CASE WHEN category = 'LEAF' THEN 'Y' ELSE 'N' END AS is_leaf,
       description, severity, category
FROM defect_type
LEFT JOIN rooted USING (defect_code)
