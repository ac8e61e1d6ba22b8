-- Exam rows as read back from JSON: unchanged.
SELECT student_id, subject, year, score, grade FROM exam_results
