-- Each defect code with the findings of its whole family.
WITH RECURSIVE family AS (
    SELECT defect_code AS head, defect_code AS member FROM defect_type
    UNION
    SELECT head, defect_code FROM family JOIN defect_type ON parent_code = member
)
SELECT head AS defect_code,
       count(DISTINCT member) AS family_size,
       coalesce(sum(qty_affected) FILTER (member = head), 0)::BIGINT AS own_qty,
       coalesce(sum(qty_affected), 0)::BIGINT AS total_qty,
       count(qc_id) AS finding_count,
       count(DISTINCT qc_id) AS inspection_count
FROM family
LEFT JOIN qc_defect ON qc_defect.defect_code = member
GROUP BY head
